-- An empty cell adds its expected count to the statistic.
WITH used AS (
    SELECT age, city FROM stored_users
    WHERE age BETWEEN 18 AND 99 AND city IN ('Paris', 'Nice', 'Toulon', 'Lyon')
),
filled(test_name, observed) AS (
    SELECT 'age', count(*) FROM used GROUP BY age
    UNION ALL
    SELECT 'city', count(*) FROM used GROUP BY city
    UNION ALL
    SELECT 'age_city', count(*) FROM used GROUP BY age, city
),
tests AS (
    SELECT *, (SELECT count(*) FROM used) AS documents
    FROM (VALUES ('age', 82), ('city', 4), ('age_city', 328)) sizes(test_name, cells)
)
SELECT test_name, documents,
    sum((observed - documents / cells) ** 2 / (documents / cells))
        + (cells - count(observed)) * documents / cells AS chi_square,
    cells - 1 AS degrees_of_freedom,
    if(count(observed) < cells, 0, min(observed)) AS smallest_cell,
    coalesce(max(observed), 0) AS largest_cell
FROM tests LEFT JOIN filled USING (test_name)
GROUP BY test_name, documents, cells
