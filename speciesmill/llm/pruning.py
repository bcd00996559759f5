"""Select the nodes of a page layout that contain the article, using statistics from the site style tree."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from speciesmill.llm.dom import Role

# Raised to the power of a node's style count, this is the share of its importance that comes from its descendants.
_DECAY_FACTOR = 0.9
# Give static text a small weight, so that a site of near-duplicate pages still has a main branch.
_MIN_WEIGHT = 0.1
_LINK_WEIGHT = 0.01
_LONG_TEXT_CHARS = 400
_TEXT_ROLES = (Role.PROSE, Role.NAMED_PROSE, Role.HEADLINE, Role.HEADING)


@dataclass(eq=False)
class Branch:
    """A node with its site-level statistics and the aggregates of its subtree in this layout.

    `presentation` is the entropy of the node's styles, and `content` is one minus the entropy of its texts'
    distribution across pages; both range from 0 to 1. Character counts are per-page means.
    """

    parent: int
    label: int
    role: int
    styles: int
    presentation: float
    content: float
    chars: float
    link_chars: float

    children: list[Branch] = field(default_factory=list)
    all_chars: float = 0.0
    importance: float = 0.0
    peak: float = 0.0
    weight: float = 0.0
    headline_weight: float = 0.0
    has_landmark: bool = False
    has_furniture: bool = False
    is_plain_grid: bool = False

    @property
    def has_headline(self) -> bool:
        return self.headline_weight > 0

    @property
    def own_weight(self) -> float:
        return (self.chars - (1 - _LINK_WEIGHT) * self.link_chars) * max(
            self.content, _MIN_WEIGHT
        )

    @property
    def prose_weight(self) -> float:
        """The weight of the text directly in this element or in its child paragraphs."""
        return self.own_weight + sum(
            child.weight for child in self.children if child.role in _TEXT_ROLES
        )

    @property
    def is_thread(self) -> bool:
        """Whether this resembles a comment thread: mostly multi-field entries (e.g. author, text) without headings."""
        entries = [
            child
            for child in self.children
            if child.role == Role.BOX
            and len(child.children) + bool(child.chars) > 1
            and not any(
                part.role == Role.HEADING or part.has_headline
                for part in child.children
            )
        ]
        is_list = len(entries) > len({entry.label for entry in entries})
        has_title = bool(entries) and self.children[0].role == Role.HEADING
        return (
            (is_list or has_title)
            and not self.has_headline
            and sum(entry.weight for entry in entries) > self.weight / 2
        )

    @property
    def claim(self) -> float:
        """The score used to rank this branch against its siblings as the article container."""
        only_headline = self.weight <= self.headline_weight
        return (
            self.weight
            * 8**self.has_landmark
            * 8 ** (self.has_headline and not only_headline)
            / 4**self.is_thread
        )

    def sum_up(self, threshold: float) -> None:
        """Compute the composite importance and other subtree aggregates. Children must be aggregated first."""
        self.all_chars = self.chars + sum(child.all_chars for child in self.children)
        own_score = self.content * (self.chars - self.link_chars)
        subtree_score = (
            own_score
            + sum(child.importance * child.all_chars for child in self.children)
        ) / (self.all_chars or 1)
        decay = _DECAY_FACTOR**self.styles if self.children else 1
        self.importance = (1 - decay) * self.presentation + decay * subtree_score
        self.peak = max(
            self.importance,
            own_score / (self.chars or 1),
            *(child.peak for child in self.children),
        )
        self.weight = self.own_weight + sum(child.weight for child in self.children)
        is_headline = self.role == Role.HEADLINE and self.content >= threshold
        self.headline_weight = (
            self.weight
            if is_headline
            else sum(child.headline_weight for child in self.children)
        )
        is_landmark = self.role in (Role.MAIN, Role.ARTICLE)
        self.has_landmark = is_landmark or any(
            child.has_landmark for child in self.children
        )
        self.is_plain_grid = self.role == Role.GRID and all(
            child.is_plain_grid for child in self.children
        )
        self.has_furniture |= any(
            child.has_furniture or child.role == Role.FURNITURE
            for child in self.children
        )


def kept_nodes(nodes: Iterable[Mapping], threshold: float) -> list[bool]:
    """Return whether each node's text belongs to the article. Parents must precede their children in `nodes`.

    A branch is noise if neither it nor any descendant reaches the threshold. Ads and comments vary between pages just
    as articles do, so two more kinds of node are pruned: those the markup identifies as boilerplate, and those outside
    the branch with most of the importance. Within that branch, plain paragraphs are retained even if they recur.
    """
    branches = [Branch(**node) for node in nodes]
    for branch in branches[1:]:
        branches[branch.parent].children.append(branch)
    for branch in reversed(branches):
        branch.sum_up(threshold)
    page = replace(branches[0])
    for branch in reversed(branches):
        branch.children = [
            child
            for child in branch.children
            if child.weight and _may_contain_article(child, page)
        ]
        branch.sum_up(threshold)

    retained: set[Branch] = set()
    stack = _find_article_branches(branches[0], threshold, retained)
    while stack:
        branch = stack.pop()
        retained.add(branch)
        # Scale the threshold by the branch's peak importance, so that an article shared by many pages stays intact.
        stack += (
            child
            for child in branch.children
            if not _is_embedded_boilerplate(child, branch, threshold * branch.peak)
        )
    return [branch in retained for branch in branches]


def _is_embedded_boilerplate(
    branch: Branch, article: Branch, min_importance: float
) -> bool:
    """Return whether a branch inside an article is noise, a link list, or a comment thread next to the paragraphs."""
    if (
        branch.children
        and not branch.has_headline
        and branch.weight < 2 * _LINK_WEIGHT * branch.all_chars
    ):
        return branch.role != Role.GRID
    if branch.is_thread and any(child.role == Role.PROSE for child in article.children):
        return (
            branch.children[0].role == Role.HEADING
            or branch.children[0].peak < min_importance
        )
    return branch.role in (Role.BOX, Role.NAMED_PROSE) and branch.peak < min_importance


def _may_contain_article(branch: Branch, page: Branch) -> bool:
    """Return whether a branch could contain the article.

    Boilerplate elements qualify only if they wrap the article, such as a page-wide form or a "with sidebar" container.
    """
    if branch.role != Role.FURNITURE or (branch.has_headline and branch.has_landmark):
        return True
    if branch.weight <= page.weight / 2:
        return False
    if page.has_headline:
        return branch.has_headline
    return branch.has_landmark if page.has_landmark else branch.has_furniture


def _find_article_branches(
    branch: Branch, threshold: float, retained: set[Branch]
) -> list[Branch]:
    """Descend through the highest-scoring children to the article body and return the article's branches.

    Nodes along the path whose own text belongs to the article are added to `retained`.
    """
    siblings: list[Branch] = []
    inside_main = False
    while branch.children and branch.role != Role.ARTICLE:
        best = max(branch.children, key=lambda child: child.claim)
        if best.role in _TEXT_ROLES or (
            branch.prose_weight >= best.weight and not best.has_landmark
        ):
            break
        inside_main = inside_main or branch.role == Role.MAIN
        parts = _expand_to_article_siblings(best, branch, threshold)
        if (
            any(part.role in _TEXT_ROLES for part in parts)
            and branch.content >= threshold
        ):
            retained.add(branch)
        is_data_table = best.is_plain_grid and any(
            part.has_headline for part in siblings + parts
        )
        if is_data_table or sum(_has_same_structure(part, best) for part in parts) > 1:
            return siblings + parts
        siblings += (part for part in parts if part is not best)
        branch = best
    is_long = min(branch.all_chars, branch.weight / _MIN_WEIGHT) >= _LONG_TEXT_CHARS
    if not (inside_main or branch.has_landmark or is_long or branch.peak >= threshold):
        return siblings
    if branch.role != Role.PAGE:
        return [*siblings, branch]
    # An article without its own container is mixed in with menus marked up as plain lists and paragraphs.
    min_importance = threshold * branch.peak
    if (
        branch.content * (branch.chars - branch.link_chars)
        >= min_importance * branch.chars
    ):
        retained.add(branch)
    return [child for child in branch.children if child.peak >= min_importance]


def _expand_to_article_siblings(
    body: Branch, parent: Branch, threshold: float
) -> list[Branch]:
    """Return the body and any siblings that belong to the same article: its headline, lead and further sections."""
    siblings = parent.children
    body_idx = siblings.index(body)
    headline_indices = (
        []
        if body.has_headline
        else [idx for idx in range(body_idx) if siblings[idx].has_headline]
    )
    start_idx = headline_indices[-1] if headline_indices else body_idx
    encloses_article = (
        not body.has_landmark and not body.has_headline and parent.role != Role.PAGE
    )
    is_layout_cell = body.role == Role.GRID and 2 * body.claim > sum(
        sibling.claim for sibling in siblings
    )
    may_continue = not is_layout_cell and (
        not body.has_headline or parent.role == Role.MAIN
    )
    may_be_lead = body.has_headline and body.role == Role.BOX and not body.has_landmark

    def is_article_part(idx: int, sibling: Branch) -> bool:
        is_prose = sibling.prose_weight > sibling.weight / 2
        is_text = sibling.role in _TEXT_ROLES or (bool(headline_indices) and is_prose)
        follows_lead = (
            may_be_lead
            and idx == body_idx + 1
            and is_prose
            and sibling.weight > body.weight / 2
        )
        continues = (
            may_continue
            and _has_same_structure(sibling, body)
            and not (body.has_headline and idx < body_idx)
        )
        return (
            start_idx <= idx < body_idx
            or continues
            or follows_lead
            or (encloses_article and is_text)
        )

    return [
        sibling
        for idx, sibling in enumerate(siblings)
        if idx in (start_idx, body_idx)
        or (sibling.peak >= threshold and is_article_part(idx, sibling))
    ]


def _has_same_structure(left: Branch, right: Branch) -> bool:
    """Return whether two siblings have the same label and a similar text structure."""

    def get_top_labels(branch: Branch) -> set[int | None]:
        weights = {None: branch.own_weight}
        for child in branch.children:
            weights[child.label] = weights.get(child.label, 0) + child.weight
        return {
            label
            for label, weight in weights.items()
            if weight >= max(weights.values()) / 2
        }

    def is_prose(branch: Branch) -> bool:
        return branch.prose_weight - branch.own_weight > branch.weight / 2

    return left.label == right.label and (
        bool(get_top_labels(left) & get_top_labels(right))
        or (is_prose(left) and is_prose(right))
    )
