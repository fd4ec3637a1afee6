WITH latest AS (
    SELECT * FROM skills WHERE onet_soc_code || element_id IS NOT NULL AND data_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY onet_soc_code, element_id, scale_id ORDER BY rating_month DESC NULLS LAST, data_value DESC
    ) = 1
)
SELECT onet_soc_code, element_id, im.data_value AS importance, im.rating_month AS importance_month,
       lv.data_value AS skill_level, lv.rating_month AS level_month
FROM (FROM latest WHERE scale_id = 'im') im
FULL JOIN (FROM latest WHERE scale_id = 'lv') lv USING (onet_soc_code, element_id)
