"""Weekly web analytics on Spark: from nested event exports to signals and fact-checked briefs."""

__version__ = "0.1.0"
