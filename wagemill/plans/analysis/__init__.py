"""Analysis jobs for pay, skills and careers."""
