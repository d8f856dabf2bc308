"""End-to-end jobs that wire operators to table locations."""
