"""Models for imputing missing snapshot data and planning the export."""
