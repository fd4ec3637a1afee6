SELECT 'major_group' AS section, place::INTEGER AS row_no, code, view_rows, wage AS avg_annual_mean_wage
FROM ranked_groups WHERE prim_state = 'md'
UNION ALL
SELECT 'top10', place::INTEGER, code, view_rows, wage FROM ranked_codes WHERE prim_state = 'md' AND place <= 10
UNION ALL
SELECT 'detail', 1, NULL, count(*), avg(a_mean) FROM skill_wages WHERE prim_state = 'md'
