"""Site staff enrolment, exam and training activity."""
