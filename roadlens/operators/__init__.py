"""DataFrame-to-DataFrame operators over position reports, report lines and text."""
