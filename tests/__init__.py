import os

# The test matrices are small, so extra BLAS threads only contend with each other and with Spark.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
