"""Column functions: text cleaning, hashed term counts and sparse vectors."""
