"""Jobs: each function takes a session and the folder holding the tables,
builds its plan from the operators and returns a DataFrame."""
