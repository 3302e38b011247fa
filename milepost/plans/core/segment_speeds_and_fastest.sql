SELECT * FROM line_segment_outputs
