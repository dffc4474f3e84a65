-- uses: campaign_doses, municipal_coverage
WITH RECURSIVE low AS (
    SELECT municipality, population, doses
    FROM municipal_coverage
    WHERE population > 0
    QUALIFY 5 * doses * sum(population) OVER () < 4 * population * sum(doses) OVER ()
), journeys AS (
    SELECT municipality AS home, co_municipio_estabelecimento AS site
    FROM campaign_doses JOIN low USING (municipality)
    WHERE co_municipio_estabelecimento IN (SELECT municipality FROM low)
    GROUP BY municipality, co_municipio_estabelecimento, low.doses
    HAVING 20 * count(*) >= low.doses
), links AS (
    SELECT home, site FROM journeys UNION SELECT site, home FROM journeys
), reach AS (
    SELECT municipality, municipality AS reached FROM low
    UNION
    SELECT municipality, site FROM reach JOIN links ON home = reached
)
SELECT own.municipality, own.doses, min(reached) AS cluster_id, count(*) AS cluster_size,
       sum(other.population)::BIGINT AS cluster_population
FROM low own JOIN reach USING (municipality) JOIN low other ON other.municipality = reached
GROUP BY own.municipality, own.doses
