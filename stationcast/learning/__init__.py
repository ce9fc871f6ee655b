"""Network training and inference: Spark prepares and distributes data, NumPy does the math."""
