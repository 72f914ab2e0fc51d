"""Identity resolution over linked advertising ids."""
