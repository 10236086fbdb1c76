"""DataFrame-to-DataFrame operators over raw lines, stored trips and the calendar."""
