"""PySpark jobs that turn messy flat exports into validated warehouse tables and report on them."""

__version__ = "0.1.0"
