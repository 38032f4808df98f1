"""Column expressions: safe division, moments and the row-wise feature families."""
