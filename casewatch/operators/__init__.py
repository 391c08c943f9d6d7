"""DataFrame-to-DataFrame operators over the case facts and the imported result tables."""
