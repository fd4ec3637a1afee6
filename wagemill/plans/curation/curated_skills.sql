SELECT * FROM skills_text
