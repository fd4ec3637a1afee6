SELECT * RENAME (onet_soc_code AS soc_code, title AS occupation_title, element_name AS skill_name) FROM skills_lowered
