SELECT * EXCLUDE (window_end) FROM ${matched_windows}
