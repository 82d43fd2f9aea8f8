"""Student enrolments in elective courses."""
