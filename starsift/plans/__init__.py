"""Query plan patterns that keep tasks balanced under data skew."""
