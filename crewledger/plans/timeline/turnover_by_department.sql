WITH opening AS (
    SELECT range::INTEGER AS report_year, dept_no, count(DISTINCT emp_no) AS people
    FROM dept_emp JOIN range(1995, 2025) ON from_date <= make_date(range, 1, 1) AND make_date(range, 1, 1) < to_date
    GROUP BY ALL
), leaving AS (
    SELECT year(to_date)::INTEGER AS report_year, dept_no, count(*) AS people FROM {{latest_department}} GROUP BY ALL
)
SELECT report_year, dept_no, coalesce(opening.people, 0) AS opening_headcount, coalesce(leaving.people, 0) AS leavers,
    100 * leavers / opening.people AS turnover_pct
FROM opening FULL JOIN leaving USING (report_year, dept_no)
WHERE dept_no IS NOT NULL AND report_year BETWEEN 1995 AND 2024
