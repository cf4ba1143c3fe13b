"""DataFrame-to-DataFrame operators of the add-on recommendation pipeline."""
