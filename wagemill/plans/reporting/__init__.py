"""Published views that join wages to skills, and the reports built on them."""
