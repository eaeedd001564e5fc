WITH born AS (
    SELECT *, birth_year::BIGINT + retirement_age AS retirement_year,
           CASE WHEN birth_year BETWEEN 1 AND 9999 AND birth_month BETWEEN 1 AND 12
                THEN make_date(birth_year, birth_month, 1) END AS birth_date
    FROM user_data
)
SELECT id, birth_date,
       floor(date_diff('month', birth_date, DATE '2020-02-01') / 12)::INT AS age_as_of,
       CASE WHEN birth_date IS NOT NULL AND retirement_year BETWEEN 1 AND 9999
            THEN make_date(retirement_year, birth_month, 1) END AS retirement_date,
       try_cast(retirement_age::BIGINT - age_as_of AS INT) AS years_to_retirement
FROM born
