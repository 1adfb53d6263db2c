"""Generic DataFrame operators that are independent of listings and stay parallel under key skew."""
