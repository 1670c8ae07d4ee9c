"""Operators that clean, deduplicate, screen, tokenize and store text for
training language models, each built for tables far larger than one machine."""
