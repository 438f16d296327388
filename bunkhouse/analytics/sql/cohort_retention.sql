WITH years AS (
    SELECT student_id, study_program, year(assigned_from - INTERVAL 7 MONTH)::INT AS housing_year,
           min(housing_year) OVER (PARTITION BY student_id) AS cohort_year
    FROM room_assignments JOIN applications USING (application_id) JOIN students USING (student_id)
),
counted AS (
    SELECT cohort_year, study_program, housing_year - cohort_year AS years_later,
           count(DISTINCT student_id) AS residents
    FROM years
    GROUP BY ALL
)
SELECT later.*, cohort.residents AS cohort_size,
       ((20000 * later.residents + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(10, 2) AS retention_rate
FROM counted later JOIN counted cohort USING (cohort_year, study_program)
WHERE cohort.years_later = 0
