{timed}
