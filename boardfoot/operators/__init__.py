"""Generic DataFrame transformations that are independent of the sales domain and its schemas."""
