"""Jobs that produce browsable listings and downloadable exports."""
