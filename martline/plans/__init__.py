"""The jobs: cleaning, the normalized load, the star load, reports and analytics."""
