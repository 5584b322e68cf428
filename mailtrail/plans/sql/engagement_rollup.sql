SELECT * FROM @include(engagement) e
