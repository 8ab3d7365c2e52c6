"""Jobs that read one stage of the lake and write the next. Each is safe to rerun."""
