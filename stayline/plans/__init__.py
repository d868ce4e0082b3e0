"""Jobs that read inputs, compose operators and write outputs."""
