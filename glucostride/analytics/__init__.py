"""Glucose, activity and feed reports. Reports on readings expect the output of `filter_usable`."""
