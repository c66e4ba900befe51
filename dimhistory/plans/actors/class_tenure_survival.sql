-- The Kaplan-Meier curve of each class, from spells regrouped out of single years.
WITH held AS (
    SELECT * FROM (SELECT *, unnest(range(start_year, end_year + 1))::INT AS year FROM actor_versions)
    QUALIFY row_number() OVER (PARTITION BY actorid, year ORDER BY start_year DESC) = 1
), spells AS (
    SELECT actorid, quality_class, count(*)::INT AS years, max(year) + 1 AS next_year
    FROM (SELECT *, year - row_number() OVER (PARTITION BY actorid, quality_class ORDER BY year) AS run FROM held)
    WHERE quality_class IN ('star', 'good', 'average', 'bad')
    GROUP BY actorid, quality_class, run
), lengths AS (
    SELECT s.quality_class, years, count(h.year) AS ended, count(*) - count(h.year) AS censored,
        (sum(count(*)) OVER (PARTITION BY s.quality_class ORDER BY years DESC))::BIGINT AS at_risk
    FROM spells s LEFT JOIN held h ON h.actorid = s.actorid AND h.year = s.next_year
    GROUP BY s.quality_class, years
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY quality_class ORDER BY years) AS survival FROM lengths
