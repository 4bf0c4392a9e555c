SELECT ['city_age', 'city', 'age', 'total'][grouping(city, age_decade) + 1] AS grain,
    city, age_decade, count(*) AS documents, count(DISTINCT email) AS distinct_emails
FROM (SELECT *, floor(age / 10)::BIGINT * 10 AS age_decade FROM stored_users)
GROUP BY CUBE (city, age_decade)
HAVING count(*) > 0
