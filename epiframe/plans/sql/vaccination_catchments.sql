-- uses: campaign_doses
WITH RECURSIVE main AS (
    SELECT home.co_municipio,
           if(coalesce(site.populacao, 0) > coalesce(home.populacao, 0), site.co_municipio, NULL) AS parent
    FROM campaign_doses
    JOIN municipalities home ON home.co_municipio = municipality
    JOIN municipalities site ON site.co_municipio = co_municipio_estabelecimento
    WHERE home.co_municipio <> site.co_municipio
    GROUP BY home.co_municipio, home.populacao, site.co_municipio, site.populacao
    QUALIFY row_number() OVER (PARTITION BY home.co_municipio ORDER BY count(*) DESC, site.co_municipio) = 1
), forest AS (
    SELECT co_municipio AS municipality, parent FROM municipalities LEFT JOIN main USING (co_municipio)
), descent AS (
    SELECT *, municipality AS centre, 0 AS hops FROM forest WHERE parent IS NULL
    UNION ALL
    SELECT forest.*, centre, hops + 1 FROM forest JOIN descent ON descent.municipality = forest.parent
)
SELECT *, count(*) OVER (PARTITION BY centre) AS catchment_size FROM descent
