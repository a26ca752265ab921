"""The batch jobs and queries, by subject. A query is a function of a session and a data folder."""
