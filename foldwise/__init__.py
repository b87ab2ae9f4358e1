"""Train, tune and compare supervised learners on Spark tables."""

__version__ = "0.1.0"
