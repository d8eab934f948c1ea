"""End-to-end jobs.  Each job takes a session and the folder holding the input
tables (``catalogue``, ``genome_tags``, ``tag_scores``, ``suppressed_tags``,
``tag_events``, ``requests``) and returns a DataFrame; jobs that maintain a
stored table write it first and return a reader of what they stored."""
