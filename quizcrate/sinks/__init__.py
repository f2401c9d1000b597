"""Writers for bundles and tables. Each stages its output, moves it into place, and backs up the previous version."""
