"""DataFrame-to-DataFrame operators over stored posts and capture lines."""
