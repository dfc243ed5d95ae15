"""Jobs that publish records without exposing private or sensitive data."""
