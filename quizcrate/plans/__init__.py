"""DataFrame transformations over a snapshot. They compute tables without writing output."""
