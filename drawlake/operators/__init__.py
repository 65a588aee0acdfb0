"""DataFrame -> DataFrame operators over draws, ball rows and tickets."""
