SELECT * FROM ${correlate_events}
