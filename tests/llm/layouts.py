"""Generate synthetic web pages with random layouts, along with their expected article text."""

import random

from tests.llm.corpus import words

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "content": "article",
}


def generate_page(seed: int, style: str) -> tuple[str, str]:
    """Return the HTML of a random page and its article text.

    ``style`` sets the section markup: "semantic" elements, descriptive "classes", or "anonymous" class names.
    """
    rng = random.Random(seed)

    def generate_text(min_words: int, max_words: int) -> str:
        return " ".join(words(rng.getrandbits(32), rng.randint(min_words, max_words)))

    def render_section(name: str, inner_html: str) -> str:
        if style == "semantic" and name in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[name]}>{inner_html}</{_SEMANTIC_TAGS[name]}>"
        return f"<div class={f'x{rng.randrange(99)}' if style == 'anonymous' else name}>{inner_html}</div>"

    def maybe_include(markup: str, probability: float = 0.6) -> str:
        return markup if rng.random() < probability else ""

    def generate_links(max_words: int) -> str:
        items = (
            f"<li><a href=/>{generate_text(1, max_words)}</a></li>"
            for _ in range(rng.randint(3, 7))
        )
        return f"<ul>{''.join(items)}</ul>"

    lines = [generate_text(3, 11)]
    article_html = f"<h1>{lines[0]}</h1>"
    for index in range(rng.randint(1, 8)):
        kind = (
            rng.choice(["p", "p", "p", "linked", "short", "h2", "list", "blockquote"])
            if index
            else "p"
        )
        if kind == "linked":
            before = generate_text(5, 30)
            link = generate_text(1, 4)
            after = generate_text(5, 30)
            article_html += f"<p>{before} <a href=/>{link}</a> {after}</p>"
            lines.append(f"{before} {link} {after}")
        elif kind == "list":
            items = [generate_text(2, 9) for _ in range(rng.randint(2, 4))]
            article_html += (
                "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>"
            )
            lines += items
        else:
            tag = "p" if kind == "short" else kind
            lines.append(
                generate_text(1, 6)
                if kind in ("short", "h2")
                else generate_text(15, 110)
            )
            article_html += f"<{tag}>{lines[-1]}</{tag}>"
        article_html += maybe_include(
            render_section("advert", f"<a href=/>{generate_text(3, 9)}</a>"), 0.1
        )

    comment_bodies = (
        f"<div><a href=/>{generate_text(1, 2)}</a> {generate_text(1, 3)}</div><p>{generate_text(5, 60)}</p>"
        for _ in range(rng.randint(1, 6))
    )
    comments = maybe_include(
        render_section(
            "comments",
            f"<h3>{generate_text(1, 2)}</h3>"
            + "".join(render_section("comment", body) for body in comment_bodies),
        )
    )
    sidebar = maybe_include(
        render_section(
            "sidebar",
            f"<h3>{generate_text(1, 3)}</h3>{generate_links(8)}{maybe_include(f'<p>{generate_text(10, 40)}</p>')}",
        )
    )
    form = maybe_include(
        f"<form><label>{generate_text(3, 12)}</label><input><button>{generate_text(1, 2)}</button></form>"
    )
    notice = maybe_include(
        render_section(
            "cookie-notice",
            f"<p>{generate_text(12, 40)} <a href=/>{generate_text(1, 2)}</a></p>",
        )
    )
    columns = rng.sample(
        [render_section("content", article_html) + comments + form, sidebar], 2
    )
    main_html = rng.choice(
        ["{}{}", "<div>{}{}</div>", "<div><div>{}</div><div>{}</div></div>"]
    ).format(*columns)
    header = render_section(
        "header",
        f"<div><a href=/>{generate_text(1, 3)}</a></div>{maybe_include(f'<p>{generate_text(3, 8)}</p>')}",
    )
    footer = render_section(
        "footer", f"{maybe_include(generate_links(2))}<p>© {generate_text(4, 25)}</p>"
    )
    top, bottom = rng.sample([notice, ""], 2)
    return (
        f"<html><body>{top}{header}{render_section('menu', generate_links(2))}{main_html}{footer}{bottom}</body></html>",
        "\n".join(lines),
    )
