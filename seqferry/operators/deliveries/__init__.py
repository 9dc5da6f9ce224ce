"""Track submitted samples and download their outputs."""
