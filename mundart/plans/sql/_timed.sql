SELECT t.*, e.start_us, e.end_us FROM tokens t JOIN speech_events e ON t.event_id = e.event_id
