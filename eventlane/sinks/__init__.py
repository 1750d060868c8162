"""Writers: delimited text, topics, lists, databases; replay-safe batch output."""
