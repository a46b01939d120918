"""Named streaming jobs: windowed totals, landing, quarantine and publishing."""
