"""Parse stored web pages, primarily ranked film lists, into records."""
