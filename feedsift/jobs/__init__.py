"""The main jobs, from source to sink: tweet routing, word counting and archiving."""
