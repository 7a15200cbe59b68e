"""Column expressions that run entirely in the JVM and work with ANSI mode on or off."""
