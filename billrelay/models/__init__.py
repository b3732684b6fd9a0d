"""Models that suggest values missing from the source data. Their output is advisory; no job delivers it."""
