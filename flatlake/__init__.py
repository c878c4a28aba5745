"""flatlake: a Bronze, Silver and Gold data lake for apartment listings, built on Spark."""

__version__ = "0.1.0"
