"""One function per screening job, taking (spark, landing folder)."""
