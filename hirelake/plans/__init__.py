"""Jobs and reports: each function takes a session and a tables folder."""
