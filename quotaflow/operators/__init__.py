"""DataFrame-to-DataFrame operators of the field-sales domain."""
