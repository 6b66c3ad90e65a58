"""The warehouse's analytic models. Input rows are not deduplicated: a track added twice counts twice."""
