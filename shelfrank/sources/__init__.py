"""Reading the input tables and publishing new versions of them."""
