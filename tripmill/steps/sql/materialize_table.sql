SELECT * FROM ${stage_green_trips}
