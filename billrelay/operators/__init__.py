"""Generic DataFrame operators with no billing logic. All of them stay parallel under heavy key skew."""
