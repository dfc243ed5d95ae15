"""Statistical models of bat activity."""
