-- The p-value is the incomplete beta function I(x; a, b), summed here as its hypergeometric series. Near x = 1, where
-- that converges slowly, the symmetry I(x; a, b) = 1 - I(1 - x; b, a) is used.
-- uses: national_panel
WITH correlations AS (
    SELECT unnest(['admissions', 'deaths']) AS outcome, count(*) AS pairs,
           unnest([corr(doses, admissions), corr(doses, deaths)]) AS correlation
    FROM national_panel
), arguments AS (
    SELECT outcome, pairs, if(pairs >= 3 AND isfinite(correlation), correlation, NULL) AS r,
           r * r * pairs < 1 AS mirrored,
           if(mirrored, r * r, greatest(1 - r * r, 0)) AS x,
           if(mirrored, 0.5, greatest(pairs - 2, 1) / 2) AS a,
           if(mirrored, greatest(pairs - 2, 1) / 2, 0.5) AS b
    FROM correlations
), series AS (
    SELECT *, if(x = 0, 0, list_sum([exp((a + k) * ln(x) + b * ln(1 - x)
                                         + lgamma(a + b + k) - lgamma(a + k + 1) - lgamma(b))
                                     FOR k IN range(40 * pairs + 100)])) AS beta
    FROM arguments
)
SELECT outcome, pairs, r, CASE WHEN mirrored THEN 1 - beta WHEN NOT mirrored THEN beta END AS p_value FROM series
